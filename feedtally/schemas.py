"""Column lists and table names shared across the library."""

# The eleven fields of a CPE 2.3 name, in the order of the naming standard (NISTIR 7695).
NAME_FIELDS = (
    "part",
    "vendor",
    "product",
    "version",
    "update_",
    "edition",
    "language",
    "sw_edition",
    "target_sw",
    "target_hw",
    "other",
)

# The fields that identify a product, with and without its category.
TRIPLE = NAME_FIELDS[:3]
VENDOR_PRODUCT = ("vendor", "product")

# The values of `part`: application, operating system, hardware.
PARTS = ("a", "o", "h")

# Join keys for matching the feeds, from least to most specific.
MATCH_KEYS = {
    "product": ("product",),
    "vendor_product": VENDOR_PRODUCT,
    "triple": TRIPLE,
    "version": (*TRIPLE, "version"),
    "name": NAME_FIELDS,
}

# The two feeds: the product dictionary and the yearly vulnerability feeds.
DICT = "dict"
CVE = "cve"

# Each feed's name table (one row per CPE name) and product table (distinct products).
NAME_TABLES = {DICT: "tbl_cpe", CVE: "tbl_cpe_from_cve"}
PRODUCT_TABLES = {DICT: "tbl_cpe_dict", CVE: "tbl_cpe_cve"}
