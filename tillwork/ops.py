"""Operation codes that identify a header's document type, and the code groups used by reports."""

OUTBOUND_PHONE = 500
INBOUND_PHONE = 501
WEB = 502
WHOLESALE = 503
FREE_ORDER = 504
PICK_LIST = 505
SERVICE = 506
BARTER_SALE = 507
MAILOUT = 508
RESHIPMENT = 510
OTHER_SALE = 515
INVOICE = 550
SUBSCRIPTION = 574
RETURN = 600

BARTER_PURCHASE = 57
REQUISITION = 250
DISCARD = 351
BANK_TRANSFER = 803

SALES = (OUTBOUND_PHONE, INBOUND_PHONE, WEB, WHOLESALE, OTHER_SALE)
RETAIL_SALES = (OUTBOUND_PHONE, INBOUND_PHONE, WEB, OTHER_SALE)
SALES_AND_FREE = (*SALES, FREE_ORDER)

# All documents for expected inbound goods, and the subset that are purchase orders.
INBOUND_ORDERS = tuple(range(1, 100))
PURCHASE_ORDERS = tuple(range(50, 60))
PAYABLE_PURCHASE_ORDERS = (50, 51, 52, 53, 54, 55, 57)

# All goods receipts, and the subset that are purchase invoices.
RECEIPTS = tuple(range(100, 121))
PURCHASES = tuple(range(100, 112))
