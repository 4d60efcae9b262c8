"""DataFrame transformations that are independent of any source or sink."""
