"""DataFrame -> DataFrame operators of the liquidity-risk workload."""
