"""The relations between warehouse tables as nested records.

Every foreign key of the specs gives two links: child -> parent (to-one,
attached as a struct, null when missing) and parent -> children (to-many,
attached as a sorted list, empty when none). With the occupation list's and
the rules' references that makes sixteen links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapgrid.operators.joins import nest_many, nest_one
from snapgrid.specs import LOAD_ORDER, SPECS


@dataclass(frozen=True)
class Link:
    name: str
    child: str
    parent: str
    child_columns: tuple
    parent_columns: tuple
    many: bool


def links() -> list[Link]:
    """All to-one and to-many links derived from the specs' foreign keys."""
    found = []
    for spec in LOAD_ORDER:
        for fk in spec.foreign_keys:
            found.append(Link(f"{spec.name}.{fk.parent}", spec.name, fk.parent, fk.columns, fk.parent_columns, False))
            found.append(Link(f"{fk.parent}.{spec.name}", spec.name, fk.parent, fk.columns, fk.parent_columns, True))
    return found


def resolve(link: Link, tables: dict[str, DataFrame]) -> DataFrame:
    """Attach one link: the parent record to each child row, or the child list to each parent row."""
    child, parent = tables[link.child], tables[link.parent]
    if link.many:
        fields = [c for c in SPECS[link.child].column_names]
        return nest_many(parent, child, list(link.parent_columns), link.child, fields,
                         child_key=list(link.child_columns))
    return nest_one(child, parent, list(link.child_columns), list(link.parent_columns), link.parent)
