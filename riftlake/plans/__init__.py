"""DataFrame plans of the lake: silver, gold and warehouse transforms and the reports."""
