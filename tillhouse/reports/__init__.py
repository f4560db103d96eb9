"""Business reports built on the sales fact table and its dimensions.

Unless documented otherwise, every report follows these conventions:

* Each sales row counts as one order, including duplicates and returns.
* A sale with a null or unmatched foreign key is excluded only if the report needs that dimension.
* Strings are compared exactly, and nulls form their own group.
* Sums ignore nulls and return null if there are no non-null values.
* Nulls sort last in ascending order and first in descending order.

Where the measure allows it, sales are pre-aggregated by key before joining a dimension, so a skewed
customer, product or store key contributes only a few rows to the join.
"""
