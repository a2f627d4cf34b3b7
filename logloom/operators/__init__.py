"""DataFrame-to-DataFrame transformations that are independent of storage paths and keep no state between runs."""
