"""Customer, product, store and revenue analytics built on the warehouse."""
