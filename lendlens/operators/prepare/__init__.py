"""Feature preprocessing. Steps that learn from data have a ``fit`` method, so they can use training rows only."""
