"""One year of reference data for a single time series with known results."""

HEADER = ("month", "marketing_spend", "online_sales", "in_store_sales")

# One row per month: marketing spend, online sales and in-store sales.
MONTHLY_SALES = [
    ("2023-01", 12000.0, 32000.0, 28000.0),
    ("2023-02", 11000.0, 31000.0, 26000.0),
    ("2023-03", 15000.0, 36000.0, 30000.0),
    ("2023-04", 14000.0, 35000.0, 29500.0),
    ("2023-05", 18000.0, 42000.0, 33000.0),
    ("2023-06", 20000.0, 45000.0, 34000.0),
    ("2023-07", 21000.0, 47000.0, 36000.0),
    ("2023-08", 19000.0, 44000.0, 35000.0),
    ("2023-09", 17000.0, 43000.0, 34000.0),
    ("2023-10", 16000.0, 41000.0, 32500.0),
    ("2023-11", 15000.0, 40000.0, 31000.0),
    ("2023-12", 22000.0, 49000.0, 38000.0),
]
