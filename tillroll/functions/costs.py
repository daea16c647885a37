"""Money and quantity expressions.

Catalogue costs arrive as text. A cost counts only when the whole text, apart from
surrounding spaces, spells a plain decimal number: an optional sign, digits with an
optional decimal point, and an optional exponent. Anything else (``n/a``, empty text,
comma decimals such as ``26,05``, Java suffixes such as ``1.5d``, ``Infinity``) has no
value. A regular expression guards the cast because Spark's own cast accepts some of
those forms.

Two numeric views exist for every amount of money:

* a ``double`` for reporting columns, and
* an exact decimal used wherever values are compared for equality (distinct order
  averages) or summed into a global figure (the baseline), so results do not depend
  on summation order or on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number with optional sign, decimal point and exponent,
# allowing surrounding spaces.
NUMBER_TEXT = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"

# Exact unit cost: 11 integer digits, and 18 decimal digits, enough for every cost
# written as the shortest round-trip text of a double of ordinary magnitude.
COST_EXACT = T.DecimalType(29, 18)
# Exact quantity: thousandths of a unit. A cost times a quantity then fits a decimal(38,21).
QUANTITY_EXACT = T.DecimalType(8, 3)
_COST_SUM = T.DecimalType(38, 21)
_QUANTITY_SUM = T.DecimalType(20, 3)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spells_number(text) -> Column:
    """True when the text is a plain decimal number (surrounding spaces allowed)."""
    return _col(text).rlike(NUMBER_TEXT)


def cost_value(text) -> Column:
    """The number a cost text spells, as a double; null when it spells none."""
    t = _col(text)
    return F.when(spells_number(t), F.trim(t).try_cast(T.DoubleType()))


def cost_exact(text) -> Column:
    """The number a cost text spells, as an exact decimal; null when it spells none.

    A cost of 10^11 or more is an error: it must not drop out of a sum unseen.
    """
    t = _col(text)
    return F.when(spells_number(t), F.coalesce(F.trim(t).try_cast(COST_EXACT), _too_large("cost", t)))


def quantity_exact(amount) -> Column:
    """An item quantity as an exact decimal; one that needs more than 8 digits, 3 of them
    decimals, is an error rather than rounded."""
    a = _col(amount)
    exact = a.try_cast(QUANTITY_EXACT)
    held = exact.cast(T.FloatType()) == a.cast(T.FloatType())
    return F.when(a.isNotNull(), F.when(held, exact).otherwise(_too_large("quantity", a)))


def _too_large(what: str, value: Column) -> Column:
    message = F.concat(F.lit(f"{what} cannot be held exactly: "), value.cast("string"))
    return F.raise_error(message).cast(COST_EXACT if what == "cost" else QUANTITY_EXACT)


def exact_ratio(numerator, denominator) -> Column:
    """Quotient of two exact sums to 18 decimal digits; null when either is null or the divisor is 0.

    Every quotient is taken in the same types, so equal ratios are equal values.
    """
    return F.try_divide(_col(numerator).cast(_COST_SUM), _col(denominator).cast(_QUANTITY_SUM))


def as_double(c) -> Column:
    return _col(c).cast(T.DoubleType())
