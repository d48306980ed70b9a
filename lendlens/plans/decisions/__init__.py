"""Jobs that evaluate the performance, cost and fairness of production scores on logged credit decisions."""
