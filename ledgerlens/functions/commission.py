"""Row-level commission measures.

The marketplace pays the seller ``ppvz_for_pay`` out of the ``retail_amount``
the buyer paid. The difference is the commission it really kept. These
expressions turn one ledger line into that rate and that signed amount.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import as_column

# Operation type names the commission reports count, as the marketplace writes
# them: sale, return and logistics. They match exactly (case and spaces).
SALE = "Продажа"
RETURN = "Возврат"
LOGISTICS = "Логистика"
# Storage and fines, which the marketplace charges beside logistics.
STORAGE = "Хранение"
FINE = "Штраф"
CHARGES = (LOGISTICS, STORAGE, FINE)


@dataclass(frozen=True)
class OperationTypes:
    """The three operation type names that the reports count."""

    sale: str = SALE
    return_: str = RETURN
    logistics: str = LOGISTICS

    @property
    def counted(self) -> list[str]:
        return [self.sale, self.return_, self.logistics]

    def is_counted(self, op: Column | str) -> Column:
        return F.coalesce(as_column(op).isin(*self.counted), F.lit(False))

    def is_sale_or_return(self, op: Column | str) -> Column:
        return F.coalesce(as_column(op).isin(self.sale, self.return_), F.lit(False))


DEFAULT_TYPES = OperationTypes()


def commission_rate(retail: Column | str, payout: Column | str) -> Column:
    """Real commission in percent of the retail amount.

    ``(1 - payout / retail) * 100`` when retail is positive (NULL if the payout
    is missing); 0 when retail is missing, zero or negative. Not clamped and
    not negated for returns.
    """
    r, p = as_column(retail), as_column(payout)
    return F.when(r > 0, (F.lit(1.0) - p / r) * F.lit(100.0)).otherwise(F.lit(0.0))


def signed_contribution(
    op: Column | str,
    retail: Column | str,
    payout: Column | str,
    types: OperationTypes = DEFAULT_TYPES,
) -> Column:
    """Commission kept on a line, signed: sales add, returns subtract, logistics cost.

    Sale ``retail - payout``; return ``payout - retail``; logistics ``-payout``
    (retail ignored); any other type 0. NULL when a needed amount is NULL.
    """
    o, r, p = as_column(op), as_column(retail), as_column(payout)
    return (
        F.when(o == types.sale, r - p)
        .when(o == types.return_, -(r - p))
        .when(o == types.logistics, -p)
        .otherwise(F.lit(0.0))
    )
