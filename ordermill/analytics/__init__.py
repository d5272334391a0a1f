"""Order analytics beyond the standard views: trends, products, customers and sketches."""
