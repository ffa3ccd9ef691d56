"""Prediction, forecasting and segmentation models.

Parameters learned per client, customer or product are kept in DataFrames, because their
cardinality grows with the data.
"""

# Round results to this many decimals, because floating-point sums vary slightly between runs.
DECIMALS = 6
