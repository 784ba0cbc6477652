"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from panelrates.cli import main
from panelrates.queries.catalog import all_queries
from panelrates.sources.store import stored_table
from tests.comparing import assert_rows


def test_list_command_prints_all_queries(capsys):
    main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())


def test_query_command_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "tables"])


def test_query_command_writes_full_result(spark, small_folder, tmp_path):
    main(["query", "rate_by_year_sex", small_folder, "--output", f"{tmp_path}/result"])
    expected = all_queries()["rate_by_year_sex"](spark, small_folder).collect()
    assert_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_explore_command_runs_on_plain_csv_file(spark, awkward_folder, tmp_path):
    # Synthetic delivery with a truncated last line.
    lines = [
        "\ufeffnation,yr,sex,age,deaths,people,rate,label,index,gdp,gdp per head,cohort",
        'Bigland,1990,male,1,3,10000,30,Bigland1990,,"1,200",5,Ember',
        "Bigland,1990,female,75+ years,1,10000,10,Bigland1990,NA,1200,5,Ember",
        "Bigland,1991,female",
    ]
    (tmp_path / "delivery.csv").write_text("\n".join(lines), encoding="utf-8")
    output_path = f"{tmp_path}/output"
    main(
        [
            "explore",
            f"{tmp_path}/delivery.csv",
            output_path,
            "--patterns",
            f"{awkward_folder}/country_patterns.parquet",
        ]
    )

    breakdowns_df = stored_table(spark, output_path, "rate_breakdowns").read_latest()
    assert_rows(
        breakdowns_df.filter("section = 'continent'"),
        [("continent", "Asia", None, 2, 20.0)],
    )
    assert_rows(
        stored_table(spark, output_path, "quarantine")
        .read_latest()
        .select("line_no", "reason"),
        [(4, "shape")],
    )
