"""steelyard: lot-based trading books (purchase lots, sales, trucks, money) as Spark jobs.

Sales are matched to purchase lots first-in-first-out, supplier bills and dealer
receipts are settled in arrival order, and stock, ledger, receivable, payable,
sales and dispatch reports are derived from the stored facts.  Every operator
takes and returns DataFrames; nothing collects fact rows to the driver.
"""

__version__ = "0.1.0"
