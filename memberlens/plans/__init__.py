"""The reports and jobs.

Each report is a function ``report(spark, source, as_of=None, ...) -> DataFrame`` where
``source`` is a folder holding the shop's tables (or a ``ShopTables``).  ``as_of`` is the
local day taken as today; when omitted it is the newest day of the membership snapshot.
"""
