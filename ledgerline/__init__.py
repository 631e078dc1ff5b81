"""ledgerline: a Spark-native personal-finance statement pipeline.

Bank card, account and current-account statement lines and a spreadsheet expense
feed are normalized into one typed ledger, tagged and categorized from rule
tables, converted into several currencies with as-of exchange rates, and
published as tables, CSV exports and serving tables, in batch or incrementally.
Every step is a plain ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
