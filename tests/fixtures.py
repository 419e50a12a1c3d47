"""Small invented inputs shared by the tests."""

from __future__ import annotations

# The hand-worked fixture: invented card transactions in the compact layout.
COMPACT_LINES = [
    "1,Alpha,A,GENERAL,10.50,SHOP ONE,01/05/2020 12:00:00 AM,1,BOOKS",
    "1,Alpha,A,GENERAL,10.50,SHOP ONE,01/05/2020 12:00:00 AM,1,BOOKS",
    "1,Alpha,A,GENERAL,4,CAFE #2,01/06/2020 12:00:00 AM,2,CAFES",
    "2,Beta,B,REFUND,-30,TOOL & CO,01/07/2020 12:00:00 AM,3,TOOLS",
    "2,Beta,B,GENERAL,30,TOOL & CO,01/07/2020 12:00:00 AM,3,TOOLS",
    "3,Gamma,G,TEA|CAKE,7.25,CAFE #2,1/8/2020 12:00:00 AM,2,COFFEE SHOPS",
    "3,Delta,D,GENERAL,99,TRAVELLER'S  INN,01/09/2020,4,HOTELS",
    "0,Zero,Z,GENERAL,1,KIOSK,01/10/2020 12:00:00 AM,5,KIOSKS",
]

# The same first row in the wide layout (x marks ignored fields).
WIDE_FIRST_LINE = "1,x,x,x,Alpha,A,GENERAL,10.50,SHOP ONE,01/05/2020 12:00:00 AM,x,BOOKS,1"

# Catalog: id 3 has a blank label, id 4 is missing.
CATALOG = [(1, "BOOKS"), (2, "CAFES"), (3, ""), (5, "KIOSKS")]

USER_FACTORS = [(0, [1.0, 1.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.5, 0.5])]
ITEM_FACTORS = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0]), (4, [0.5, 0.25]), (5, [2.0, 2.0])]


def line_table(spark, lines, file_name="feed/one.csv"):
    rows = [(i + 1, file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, line STRING")


def factor_table(spark, rows):
    return spark.createDataFrame(rows, "id INT, features ARRAY<DOUBLE>")
