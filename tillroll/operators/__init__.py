"""Distributed building blocks that Spark has no single operator for."""

from tillroll.operators.joins import SizedTable, join_sized, measure
from tillroll.operators.numbering import number_rows
from tillroll.operators.running import chunked_running

__all__ = ["SizedTable", "join_sized", "measure", "number_rows", "chunked_running"]
