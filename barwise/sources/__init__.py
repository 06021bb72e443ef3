"""Sources and sinks: the folder of given tables, vendor feeds and the warehouse."""

from barwise.sources.symbol_list import read_symbol_list
from barwise.sources.tables import read_table
from barwise.sources.vendor import read_landed
from barwise.sources.warehouse import Warehouse, work_root

__all__ = ["Warehouse", "read_landed", "read_symbol_list", "read_table", "work_root"]
