"""Reading landed tables and storing stage tables."""

from factorflow.sources.landed import LandedTables
from factorflow.sources.store import StageStore, storage_root

__all__ = ["LandedTables", "StageStore", "storage_root"]
