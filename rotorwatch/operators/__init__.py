"""DataFrame transformations that avoid shuffling all of a motor's rows into a single task."""
