"""Declared schemas of the seven internet-sales star tables, with column names as delivered.

Reading with a declared schema skips type inference. It does not notice missing or added columns;
ingestion checks those first.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    kinds = {
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "string": StringType(),
        "boolean": BooleanType(),
        "date": DateType(),
        "timestamp_ntz": TimestampNTZType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


FACT_INTERNET_SALES = _schema(
    "ProductKey bigint, OrderDateKey int, DueDateKey int, ShipDateKey int, CustomerKey bigint,"
    "PromotionKey int, CurrencyKey int, SalesTerritoryKey int, SalesOrderNumber string,"
    "SalesOrderLineNumber int, RevisionNumber int, OrderQuantity int, UnitPrice double,"
    "ExtendedAmount double, UnitPriceDiscountPct double, DiscountAmount double,"
    "ProductStandardCost double, TotalProductCost double, SalesAmount double, TaxAmt double,"
    "Freight double, CarrierTrackingNumber string, CustomerPONumber string,"
    "OrderDate timestamp_ntz, DueDate timestamp_ntz, ShipDate timestamp_ntz"
)

DIM_PRODUCT = _schema(
    "ProductKey bigint, ProductAlternateKey string, ProductSubcategoryKey int,"
    "EnglishProductName string, StandardCost double, FinishedGoodsFlag boolean, Color string,"
    "Size string, Weight double, ListPrice double, DealerPrice double, ProductLine string,"
    "DaysToManufacture int, EnglishDescription string, StartDate timestamp_ntz,"
    "EndDate timestamp_ntz, Status string"
)

DIM_PRODUCT_SUBCATEGORY = _schema(
    "ProductSubcategoryKey int, ProductSubcategoryAlternateKey int,"
    "EnglishProductSubcategoryName string, ProductCategoryKey int"
)

DIM_PRODUCT_CATEGORY = _schema(
    "ProductCategoryKey int, ProductCategoryAlternateKey int, EnglishProductCategoryName string"
)

DIM_CUSTOMER = _schema(
    "CustomerKey bigint, GeographyKey int, CustomerAlternateKey string, Title string,"
    "FirstName string, MiddleName string, LastName string, BirthDate date, MaritalStatus string,"
    "Gender string, EmailAddress string, YearlyIncome double, TotalChildren int,"
    "NumberChildrenAtHome int, EnglishEducation string, EnglishOccupation string,"
    "HouseOwnerFlag string, NumberCarsOwned int, AddressLine1 string, Phone string,"
    "DateFirstPurchase date, CommuteDistance string"
)

DIM_SALES_TERRITORY = _schema(
    "SalesTerritoryKey int, SalesTerritoryAlternateKey int, SalesTerritoryRegion string,"
    "SalesTerritoryCountry string, SalesTerritoryGroup string"
)

DIM_DATE = _schema(
    "DateKey int, FullDateAlternateKey date, DayNumberOfWeek int, EnglishDayNameOfWeek string,"
    "DayNumberOfMonth int, DayNumberOfYear int, WeekNumberOfYear int, EnglishMonthName string,"
    "MonthNumberOfYear int, CalendarQuarter int, CalendarYear int, CalendarSemester int,"
    "FiscalQuarter int, FiscalYear int"
)

# Tables beside the seven: promotions, user events, and orders with their lines.
DIM_PROMOTION = _schema(
    "PromotionKey bigint, PromotionAlternateKey bigint, EnglishPromotionName string,"
    "EnglishPromotionType string, DiscountPct double, StartDate timestamp_ntz, EndDate timestamp_ntz"
)

EVENTS = _schema(
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
)

ORDERS = _schema(
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
    "o_orderdate timestamp_ntz, o_orderpriority string"
)

LINEITEM = _schema(
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,"
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string,"
    "l_linestatus string, l_shipdate timestamp_ntz"
)

OTHER_SCHEMAS: dict[str, StructType] = {
    "dim_promotion": DIM_PROMOTION,
    "events": EVENTS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}

# Table name as stored -> declared schema, in load order.
STAR_SCHEMAS: dict[str, StructType] = {
    "fact_internet_sales": FACT_INTERNET_SALES,
    "dim_product": DIM_PRODUCT,
    "dim_product_subcategory": DIM_PRODUCT_SUBCATEGORY,
    "dim_product_category": DIM_PRODUCT_CATEGORY,
    "dim_customer": DIM_CUSTOMER,
    "dim_sales_territory": DIM_SALES_TERRITORY,
    "dim_date": DIM_DATE,
}

STAR_TABLES = tuple(STAR_SCHEMAS)

# Join keys each table declares, after snake-case renaming.
DECLARED_KEYS: dict[str, tuple[str, ...]] = {
    "fact_internet_sales": ("product_key", "customer_key", "order_date_key", "sales_territory_key"),
    "dim_product": ("product_key", "product_subcategory_key"),
    "dim_product_subcategory": ("product_subcategory_key", "product_category_key"),
    "dim_product_category": ("product_category_key",),
    "dim_customer": ("customer_key",),
    "dim_sales_territory": ("sales_territory_key",),
    "dim_date": ("date_key",),
}

# Foreign keys of the fact: fact column -> (dimension table, dimension column).
FACT_FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "product_key": ("dim_product", "product_key"),
    "customer_key": ("dim_customer", "customer_key"),
    "order_date_key": ("dim_date", "date_key"),
    "sales_territory_key": ("dim_sales_territory", "sales_territory_key"),
}

# Primary key of each dimension, as stored.
DIMENSION_KEYS: dict[str, str] = {
    "dim_product": "ProductKey",
    "dim_product_subcategory": "ProductSubcategoryKey",
    "dim_product_category": "ProductCategoryKey",
    "dim_customer": "CustomerKey",
    "dim_sales_territory": "SalesTerritoryKey",
    "dim_date": "DateKey",
}

# Columns that identify a fact row's content: rows equal in these are exact copies.
SALE_ID = ("sales_order_number", "sales_order_line_number", "revision_number")
