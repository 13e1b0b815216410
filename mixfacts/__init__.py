"""Build regional marketing and sales fact tables from raw feeds, mappings and budgets on Spark."""

from mixfacts.plans.model import DataModel
from mixfacts.plans.publish import publish, read_published
from mixfacts.rules import Rules
from mixfacts.sources.catalog import Inputs
from mixfacts.sources.deliveries import Location

__all__ = ["DataModel", "Inputs", "Location", "Rules", "publish", "read_published"]
