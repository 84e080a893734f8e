"""A synthetic shop dataset with nine baskets, small enough to verify by hand."""

from pathlib import Path

from basketweave.jobs.catalog import RawFiles

CLASSES = """\
product_class_id,product_subcategory,product_category,product_department,product_family
1,Milk,Dairy,Fresh,Food
2,Cheese,Dairy,Fresh,Food
3,Bread,Bread,Bakery,Food
4,Beer,Alcohol,Beverages,Drink
5,Chips,Snacks,Pantry,Food
"""

PRODUCTS = """\
product_name,product_class_id,product_id
"Milk, whole",1,1
"Cheese, ""aged"" wedge",2,2
"Bread, sliced",3,3
Beer,4,4
Chips,5,5
Oat milk,1,6
Never sold,2,7
"""

SALES = """\
product_id,time_id,customer_id,promotion_id,store_id,store_sales,store_cost,unit_sales
1.0000,1,1,0,1,4,2,2.0000
2,1,1,0,1,5,2.5,1
3,1,1,0,2,3,1.25,1
1,2,1,0,1,2,1,1
6,2,1,0,1,6,5,2
3,2,1,0,1,3,1.25,1
1,1,2,0,1,2,1,1
2,1,2,0,1,10,5,2
3,1,2,0,1,3,1.25,1
1,2,2,0,1,9,1,1
4,3,2,0,1,4,2.5,1
5,3,2,0,1,2,1.25,1
4,1,3,0,1,8,5,2
5,1,3,0,1,2,1.25,1
4,2,3,0,1,4,2.5,1
4,1,4,0,1,4,2.5,1
5,1,4,0,1,6,3.75,3
4,3,4,0,1,4,2.5,1
5,3,4,0,1,2,1.25,1
1,3,4,0,1,2,1,1
3,3,4,0,1,3,1.25,1
"""


def write(directory: Path, extra_sales: str = "") -> RawFiles:
    """Write the classes, products and sales CSV files."""
    contents = {"classes": CLASSES, "products": PRODUCTS, "sales": SALES + extra_sales}
    for name, text in contents.items():
        (directory / f"{name}.csv").write_text(text)
    return RawFiles(*(str(directory / f"{name}.csv") for name in contents))


def read_csv_lines(directory: Path) -> list[str]:
    """Return the header followed by the data lines of all CSV part files, in file order."""
    parts = [part.read_text().splitlines() for part in sorted(directory.glob("part-*"))]
    return parts[0][:1] + [line for part in parts for line in part[1:]]
