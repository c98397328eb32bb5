"""Readers and writers at the edges of the jobs."""

from starhouse.sources.tables import (
    read_prior_dim_product, read_product_snapshots, read_shop_orders, read_table,
    read_user_snapshots,
)

__all__ = ["read_prior_dim_product", "read_product_snapshots", "read_shop_orders",
           "read_table", "read_user_snapshots"]
