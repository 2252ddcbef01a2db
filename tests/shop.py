"""Synthetic CSV exports for a sample shop, small enough to calculate the expected results by hand."""

from pathlib import Path

PREFIX = "Shop_"

_SALES_HEADER = "OrderDate,OrderNumber,ProductKey,CustomerKey,TerritoryKey,OrderLineItem,OrderQuantity"
EXPORTS = {
    "Product Categories": ["ProductCategoryKey,CategoryName", "1,Camping"],
    "Product Subcategories": [
        "ProductSubcategoryKey,SubcategoryName,ProductCategoryKey",
        "1,Tents,1",
        "2,Lost,9",
    ],
    "Product": [
        "ProductKey,ProductSubcategoryKey,ProductSKU,ProductName,ModelName,ProductDescription,"
        "ProductColor,ProductSize,ProductStyle,ProductCost,ProductPrice",
        '1,1,T-1,Dome red,Dome,"light, roomy",Red,L,U,4.5,10.1',
        "1,1,T-1,Dome red,Dome,reworded,Red,L,U,4.5,10.1",
        "2,1,T-2,Dome blue,Dome,,Blue,L,U,4.5,20.25",
        "3,2,S-1,Sticker,Sticker,,,,,0.1,0",
        "4,,R-1,Rope,Rope,,,,,1,3",
    ],
    "Sales Data 2020": [
        _SALES_HEADER,
        "2020-01-31,A,1,1,1,1,2",
        "2020-01-31,A,1,1,1,1,2",
        "2020-04-01,B,3,2,1,1,5",
    ],
    "Sales Data 2021": [
        _SALES_HEADER,
        "2020-01-31,A,1,1,1,1,2",
        "1/31/2021,C,2,2,2,1,1",
        "1/31/2021,C,2,2,2,1,1.0",
    ],
    "Sales Data 2022": [
        _SALES_HEADER,
        "someday,,4,,99,1,7",
        "2022-02-02,D,404,1,1,1,1",
        "2022-02-02,D,1,1,1,2,bad",
    ],
    "Returns Data": [
        "ReturnDate,TerritoryKey,ProductKey,ReturnQuantity",
        *["2021-03-01,1,1,1"] * 2,
        "2021-03-01,1,2,3",
    ],
    "Territory": [
        "SalesTerritoryKey,Region,Country,Continent",
        "1,North,Arland,East",
        "2,North,Arland,East",
    ],
    "Customer": [
        "CustomerKey,LastName,Email,LoyaltyCard,EraseRequested",
        "1,Keeper,one@shop.test,,false",
        "2,Leaver,two@shop.test,,true",
    ],
    "Calendar": ["CalendarDate", "2020-01-31"],
}

GOLD = {
    "product_performance": [
        (1, "Dome", "Camping", 20.2, 2, 2),
        (2, "Dome", "Camping", 40.5, 2, 2),
        (4, "Rope", None, 21, 7, 0),
    ],
    "territory_performance": [("North", "Arland", "East", 60.7, 9, 5)],
    "monthly_finance_performance": [
        (None, None, 21, 0),
        (2020, "April", 0, 1),
        (2020, "January", 20.2, 1),
        (2021, "January", 40.5, 2),
        (2022, "February", None, 1),
    ],
    "returns_performance": [("Camping", "Dome", 5, 3)],
}


def write_exports(folder: Path, extra_lines: dict[str, list[str]] | None = None) -> str:
    """Write one CSV per export, appending any `extra_lines`, plus a text file that ingestion should ignore."""
    folder.mkdir()
    for name, lines in EXPORTS.items():
        (folder / f"{PREFIX}{name}.csv").write_text(
            "\n".join(lines + (extra_lines or {}).get(name, [])) + "\n"
        )
    (folder / "notes.txt").write_text("Not an export.\n")
    return str(folder)
