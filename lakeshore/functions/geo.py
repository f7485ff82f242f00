"""Geography column expressions: compass coordinates, state codes and name similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter codes of the 50 US states and the District of Columbia.
US_STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA",
    "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK",
    "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY", "DC",
)
# Territories whose region codes map to themselves.
US_TERRITORY_PREFIXES = ("PR", "GU", "VI")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def compass_coordinate(col) -> Column:
    """``32.95N`` -> 32.95 and ``117.77W`` -> -117.77 (decimal degrees with a compass
    letter); anything unreadable is NULL."""
    c = F.trim(_c(col))
    number = F.substring(c, F.lit(1), F.length(c) - 1).try_cast("double")
    letter = F.upper(F.substring(c, -1, 1))
    return (F.when(letter.isin("N", "E"), number)
             .when(letter.isin("S", "W"), -number))


def region_to_state(col) -> Column:
    """ISO region code to a state: the part after the first ``-`` when it is a state
    or DC; else the prefix for PR, GU and VI; else NULL."""
    c = _c(col)
    after_first = F.regexp_extract(c, r"^[^-]*-(.*)$", 1)
    prefix = F.substring(c, 1, 2)
    return (F.when(c.contains("-") & after_first.isin(*US_STATE_CODES), after_first)
             .when(prefix.isin(*US_TERRITORY_PREFIXES), prefix))


def address_to_state(col) -> Column:
    """The state of a formatted address ``..., City, ST 12345, Country``: the first
    upper-case run ``[A-Z].*[A-Z]`` of the second-last comma part; a second-last part
    ``Washington`` means DC. NULL when there is none."""
    parts = F.split(_c(col), ",")
    second_last = F.trim(F.try_element_at(parts, F.lit(-2)))
    code = F.nullif(F.regexp_extract(second_last, r"([A-Z].*[A-Z])", 1), F.lit(""))
    return F.when(second_last == "Washington", F.lit("DC")).otherwise(code)


def common_subsequence(a: Column, b: Column) -> Column:
    """Length of the longest sequence of characters that both texts hold in order.

    The work is the product of their lengths, so this is for names, not for long texts.
    """
    letters = lambda x: F.filter(F.split(x, ""), lambda c: c != "")

    def next_row(row: Column, letter: Column) -> Column:
        def extend(so_far: Column, other: Column) -> Column:
            at = F.size(so_far)  # row[at] stands above the new cell, row[at - 1] above its left neighbour
            return F.concat(so_far, F.array(F.when(letter == other, F.get(row, at - 1) + 1).otherwise(
                F.greatest(F.get(row, at), F.get(so_far, at - 1)))))
        return F.aggregate(letters(b), F.array(F.lit(0)), extend)
    return F.array_max(F.aggregate(letters(a), F.array_repeat(F.lit(0), F.length(b) + 1), next_row))


def _ratio(a: Column, b: Column) -> Column:
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(100)).otherwise(F.round(200 * common_subsequence(a, b) / total))


def token_set_score(a, b) -> Column:
    """Token-overlap similarity 0-100 of two names, in the manner of a token-set ratio:
    the sorted shared tokens are compared with each side's full sorted token list,
    and the best of the three pairings counts. A pairing scores the characters that both
    have in common, in order, out of all their characters, so a changed letter counts on
    both sides: Arlington and Irlington score 89."""
    ta = F.array_distinct(F.split(F.lower(F.trim(_c(a))), r"\s+"))
    tb = F.array_distinct(F.split(F.lower(F.trim(_c(b))), r"\s+"))
    inter = F.array_join(F.array_sort(F.array_intersect(ta, tb)), " ")
    rest_a = F.array_join(F.array_sort(F.array_except(ta, tb)), " ")
    rest_b = F.array_join(F.array_sort(F.array_except(tb, ta)), " ")
    t1 = F.trim(F.concat_ws(" ", inter, rest_a))
    t2 = F.trim(F.concat_ws(" ", inter, rest_b))
    return F.greatest(_ratio(inter, t1), _ratio(inter, t2), _ratio(t1, t2)).cast("int")


def coordinate_pair(col) -> tuple[Column, Column]:
    """Longitude and latitude of a text such as ``-71.5, 42.25``; both NULL for any other text."""
    number = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
    pattern = rf"\A *{number} *, *{number} *\z"
    part = lambda i: F.when(_c(col).rlike(pattern), F.regexp_extract(_c(col), pattern, i).try_cast("double"))
    return part(1), part(2)
