"""DataFrame transformations. Inputs are assumed to have no duplicate rows unless stated otherwise."""
