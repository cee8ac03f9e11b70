"""DataFrame-to-DataFrame jobs of the store: carts, checkouts, catalog, feeds, accounts, traffic."""
