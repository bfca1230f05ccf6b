"""Business rules written as JVM-side column expressions.

All rule tables are plain data, stated once here in natural order, and turned
into ``when`` chains or map lookups so that they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Broad customer category of each exact customer category; anything else is 'Other'.
BROAD_CUSTOMER_CATEGORY = {
    "SUPERMARKET": "Retail",
    "RETAIL": "Retail",
    "SCHOOL": "Institutional",
    "F&B": "Food Service",
    "RESTAURANT": "Food Service",
}
BROAD_CUSTOMER_CATEGORY_DEFAULT = "Other"

# Item category rules, first match wins: lower-cased description contains a keyword.
ITEM_CATEGORY_RULES = [
    ("Raw", ["raw", "fresh", "chix", "chicken"]),
    ("RTC", ["rtc", "ready", "cooked", "grilled", "fried"]),
]
ITEM_CATEGORY_DEFAULT = "Other"

# Fill values used by the cleaning stage.
UNKNOWN_CUSTOMER_CATEGORY = "UNKNOWN"
MISSING_DESCRIPTION = "CONTAINER / STOCKS"

# First surrogate code for lines without a SKU, and the step used when real codes
# already reach that range.
SURROGATE_CODE_START = 9000
SURROGATE_CODE_STEP = 1000

# Own-price elasticity labels.
OWN_INELASTIC = "Inelastic (< 0.5)"
OWN_UNIT_ELASTIC = "Unit Elastic (0.5-1)"
OWN_ELASTIC = "Elastic (> 1)"
UNKNOWN_LABEL = "Unknown"

# Cross-price elasticity labels.
CROSS_STRONG_SUBSTITUTES = "Strong Substitutes (> 0.5)"
CROSS_WEAK_SUBSTITUTES = "Weak Substitutes (0-0.5)"
CROSS_WEAK_COMPLEMENTS = "Weak Complements (-0.5-0)"
CROSS_STRONG_COMPLEMENTS = "Strong Complements (< -0.5)"

# RFM segment names.
SEG_CHAMPIONS = "Champions"
SEG_LOYAL = "Loyal Customers"
SEG_POTENTIAL = "Potential Loyalists"
SEG_AT_RISK = "At Risk Customers"
SEG_HIBERNATING = "Hibernating"
SEG_LOST = "Lost Customers"
SEG_NEW = "New Customers"

# Score-sum thresholds of the base segment, highest first.
RFM_SUM_SEGMENTS = [
    (24, SEG_CHAMPIONS),
    (18, SEG_LOYAL),
    (12, SEG_POTENTIAL),
    (9, SEG_AT_RISK),
    (6, SEG_HIBERNATING),
]


def broad_customer_category(category: Column) -> Column:
    """Map a customer category (matched exactly) to its broad group."""
    expr = None
    for name, broad in BROAD_CUSTOMER_CATEGORY.items():
        cond = category == F.lit(name)
        expr = F.when(cond, F.lit(broad)) if expr is None else expr.when(cond, F.lit(broad))
    return expr.otherwise(F.lit(BROAD_CUSTOMER_CATEGORY_DEFAULT))


def item_category(description: Column, rules=None, default: str = ITEM_CATEGORY_DEFAULT) -> Column:
    """First rule whose keyword is a substring of the lower-cased description."""
    rules = ITEM_CATEGORY_RULES if rules is None else rules
    lowered = F.lower(description)
    expr = None
    for label, keywords in rules:
        for kw in keywords:
            cond = F.coalesce(lowered.contains(F.lit(kw)), F.lit(False))
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 places the way NumPy does: rint(x * 100) / 100."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def unit_price(amount: Column, qty: Column) -> Column:
    """Amount / quantity in double, rounded half-even to cents; 0 when undefined."""
    q = qty.cast("double")
    price = F.when(q.isNull() | (q == 0) | amount.isNull(), F.lit(None)).otherwise(
        amount.cast("double") / q
    )
    return F.coalesce(round_half_even_2(price), F.lit(0.0))


def own_elasticity_class(e: Column, legacy: bool = False) -> Column:
    """Label an own-price elasticity; ``legacy`` labels the unit band as elastic."""
    unit_label = OWN_ELASTIC if legacy else OWN_UNIT_ELASTIC
    return (
        F.when(e.isNull(), F.lit(UNKNOWN_LABEL))
        .when(e > F.lit(-0.5), F.lit(OWN_INELASTIC))
        .when(e >= F.lit(-1.0), F.lit(unit_label))
        .otherwise(F.lit(OWN_ELASTIC))
    )


def cross_elasticity_class(c: Column) -> Column:
    """Label a cross-price elasticity; an exact zero counts as a strong complement."""
    return (
        F.when(c.isNull(), F.lit(UNKNOWN_LABEL))
        .when(c > F.lit(0.5), F.lit(CROSS_STRONG_SUBSTITUTES))
        .when(c > F.lit(0.0), F.lit(CROSS_WEAK_SUBSTITUTES))
        .when((c >= F.lit(-0.5)) & (c < F.lit(0.0)), F.lit(CROSS_WEAK_COMPLEMENTS))
        .otherwise(F.lit(CROSS_STRONG_COMPLEMENTS))
    )


def base_rfm_segment(score_sum: Column) -> Column:
    expr = None
    for threshold, name in RFM_SUM_SEGMENTS:
        cond = score_sum >= F.lit(threshold)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(SEG_LOST))


def rfm_segment(r: Column, f: Column, m: Column, score_sum: Column) -> Column:
    """Override rules on the R, F and M scores, then the score-sum segment."""
    return (
        F.when((r <= 2) & (f <= 2), F.lit(SEG_LOST))
        .when((r <= 2) & (f <= 4), F.lit(SEG_HIBERNATING))
        .when((r >= 4) & (f <= 2) & (m <= 3), F.lit(SEG_NEW))
        .when((r >= 4) & (f >= 4) & (m >= 8), F.lit(SEG_CHAMPIONS))
        .otherwise(base_rfm_segment(score_sum))
    )
