"""The demand model: features, training, saved bundles, evaluation and related analyses."""
