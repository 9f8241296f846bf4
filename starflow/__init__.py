"""Spark ETL and analytics that load a music app's JSON logs and song files into a star schema."""

from starflow.plans.etl import full_refresh, reset_warehouse, run_etl
from starflow.plans.incremental import load_increment
from starflow.sources.delivery import Delivery
from starflow.storage.warehouse import Warehouse
from starflow.tables import Table

__all__ = [
    "Delivery",
    "Table",
    "Warehouse",
    "full_refresh",
    "load_increment",
    "reset_warehouse",
    "run_etl",
]
