"""Linear, additive and random-forest regression models, each fitted from aggregate statistics."""
