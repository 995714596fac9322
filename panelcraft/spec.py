"""Column roles of a statement panel.

A panel is a table with one row per statement: an entity key, an arrival
order, a statement date and many value columns.  ``PanelSpec`` names the
role of every column so that feature code never hard-codes column lists,
and validates a DataFrame's schema against those roles before any value is
read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


# Column families of the credit statement feed, in the order features are
# built.  Spend, balance, payment and delinquency columns are the "family"
# columns that get lag, middle-row and sum features.
SPEND = ("S_3", "S_5", "S_6", "S_7", "S_8", "S_9", "S_11", "S_12", "S_13", "S_15", "S_16",
    "S_17", "S_18", "S_19", "S_20", "S_22", "S_23", "S_24", "S_25", "S_26", "S_27")
BALANCE = ("B_1", "B_2", "B_3", "B_5", "B_6", "B_7", "B_8", "B_9", "B_10", "B_11", "B_12",
    "B_13", "B_14", "B_15", "B_17", "B_18", "B_21", "B_23", "B_24", "B_25", "B_26", "B_27",
    "B_28", "B_36", "B_37", "B_40")
PAYMENT = ("P_2", "P_3", "P_4")
DELINQUENCY = ("D_39", "D_41", "D_42", "D_45", "D_46", "D_48", "D_50", "D_51", "D_53", "D_55",
    "D_56", "D_58", "D_59", "D_60", "D_62", "D_70", "D_71", "D_74", "D_75", "D_78", "D_83",
    "D_102", "D_112", "D_113", "D_115", "D_118", "D_119", "D_121", "D_122", "D_128", "D_132",
    "D_140", "D_141", "D_144", "D_145")
# Small integer codes; -1 is an ordinary code.
CATEGORICAL = ("B_30", "B_38", "D_114", "D_116", "D_117", "D_120", "D_126",
               "D_63", "D_64", "D_66", "D_68")
# Categorical columns that also get a mean feature.
AVERAGED_CATEGORICAL = ("B_30", "B_38", "D_114", "D_117", "D_120", "D_126", "D_66")
# Redundant columns removed before feature building.
DROPPED = ("D_103", "D_139")
# Latest-statement items netted against each payment column ("after pay").
AFTER_PAY_ITEMS = ("B_11", "B_14", "B_17", "D_39", "D_131", "S_16", "S_23")
AFTER_PAY_PAYMENTS = ("P_2", "P_3")


@dataclass(frozen=True)
class PanelSpec:
    """Roles of the columns of a statement panel."""

    key: str = "customer_ID"
    order: str = "statement_id"
    date: str = "S_2"
    spend: tuple[str, ...] = SPEND
    balance: tuple[str, ...] = BALANCE
    payment: tuple[str, ...] = PAYMENT
    delinquency: tuple[str, ...] = DELINQUENCY
    categorical: tuple[str, ...] = CATEGORICAL
    averaged_categorical: tuple[str, ...] = AVERAGED_CATEGORICAL
    dropped: tuple[str, ...] = DROPPED
    after_pay_items: tuple[str, ...] = AFTER_PAY_ITEMS
    after_pay_payments: tuple[str, ...] = AFTER_PAY_PAYMENTS
    # Filled by ``bind``: every value column of the bound schema, in schema
    # order, that is not a key, order, date, categorical or dropped column.
    numeric: tuple[str, ...] = field(default=())
    # Filled by ``bind``: the bound schema's column names, in order.
    columns: tuple[str, ...] = field(default=())

    @property
    def family(self) -> tuple[str, ...]:
        return self.payment + self.spend + self.balance + self.delinquency

    @property
    def extreme_families(self) -> tuple[str, ...]:
        """Columns compared with their history extremes: spend, payment, balance."""
        return self.spend + self.payment + self.balance

    def role(self, name: str) -> str:
        if name == self.key:
            return "key"
        if name == self.order:
            return "order"
        if name == self.date:
            return "date"
        if name in self.dropped:
            return "dropped"
        if name in self.categorical:
            return "categorical"
        for role, cols in (("payment", self.payment), ("spend", self.spend),
                           ("balance", self.balance),
                           ("delinquency", self.delinquency)):
            if name in cols:
                return role
        return "numeric"

    def bind(self, schema: T.StructType) -> "PanelSpec":
        """Validate ``schema`` against the roles and fix the numeric list.

        Raises ``ValueError`` when a role column is missing or has the wrong
        type, so a bad feed fails before any data is read.
        """
        names = schema.fieldNames()
        types = {f.name: f.dataType for f in schema.fields}
        problems = []
        for col, want in ((self.key, T.StringType), (self.order, T.LongType),
                          (self.date, T.StringType)):
            if col not in types:
                problems.append(f"missing {col}")
            elif not isinstance(types[col], want):
                problems.append(f"{col} is {types[col].simpleString()}")
        for col in self.categorical:
            if col not in types:
                problems.append(f"missing categorical {col}")
            elif not isinstance(types[col], T.IntegerType):
                problems.append(f"categorical {col} is {types[col].simpleString()}")
        numeric = []
        for col in names:
            if self.role(col) in ("payment", "spend", "balance", "delinquency",
                                  "numeric"):
                if not isinstance(types[col], (T.FloatType, T.DoubleType)):
                    problems.append(f"numeric {col} is {types[col].simpleString()}")
                numeric.append(col)
        for col in self.family:
            if col not in types:
                problems.append(f"missing family column {col}")
        if problems:
            raise ValueError("statement schema does not fit the panel spec: "
                             + "; ".join(problems))
        return PanelSpec(**{**self.__dict__, "numeric": tuple(numeric),
                            "columns": tuple(names)})

    def in_schema_order(self, cols) -> list[str]:
        """``cols`` in the order of the bound schema (given order if unbound)."""
        if not self.columns:
            return list(cols)
        wanted = set(cols)
        return [c for c in self.columns if c in wanted]

    @property
    def value_columns(self) -> tuple[str, ...]:
        """Numeric then categorical columns: everything a feature is built from."""
        return self.numeric + self.categorical


PRESET = PanelSpec()
