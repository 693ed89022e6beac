"""Named spatial predicates, evaluated against a column of DE-9IM matrices."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DISJOINT = "FF*FF****"
INTERIORS_INTERSECT = "T********"

# OGC Simple Features patterns. A relation holds if any of its patterns matches.
_PATTERNS = {
    "intersects": (INTERIORS_INTERSECT, "*T*******", "***T*****", "****T****"),
    "equals": ("T*F**FFF*",),
    "within": ("T*F**F***",),
    "contains": ("T*****FF*",),
    "touches": ("FT*******", "F**T*****", "F***T****"),
    "overlaps": ("0*0***0**", "1*1***1**", "2*2***2**"),
    "crosses": (
        "0*0***1**",
        "0*0***2**",
        "1*1***2**",
        "0*1***0**",
        "0*2***0**",
        "1*2***1**",
        "0*1***1**",
    ),
    "disjoint": (DISJOINT,),
}


def relation_regex(relation: str) -> str:
    """Return the regular expression for a named relation or a nine-character DE-9IM pattern."""
    if relation not in _PATTERNS and not re.fullmatch(r"[TF012*]{9}", relation):
        raise ValueError(
            f"{relation!r} is neither a DE-9IM pattern nor one of {', '.join(_PATTERNS)}"
        )
    alternatives = "|".join(_PATTERNS.get(relation, (relation,)))
    return f"^({alternatives.replace('*', '.').replace('T', '[012]')})$"


def holds(matrix: Column | str, relation: str) -> Column:
    return F.regexp_like(matrix, F.lit(relation_regex(relation)))


def first_matching_relation(matrix: str, *relations: str, otherwise: str) -> Column:
    return F.coalesce(
        *(F.when(holds(matrix, relation), relation) for relation in relations),
        F.lit(otherwise),
    )
