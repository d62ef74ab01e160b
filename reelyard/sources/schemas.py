"""Declared schemas of the input tables."""

STORE_SCHEMAS = {
    "store_customers": "customerid BIGINT, age INT",
    "store_products": (
        "prod_id BIGINT, category INT, title STRING, actor STRING, price DECIMAL(12,2), special INT, "
        "common_prod_id BIGINT"
    ),
    "store_inventory": "prod_id BIGINT, quan_in_stock INT, sales INT",
    "store_orders": (
        "orderid BIGINT, orderdate DATE, customerid BIGINT, netamount DECIMAL(12,2), tax DECIMAL(12,2), "
        "totalamount DECIMAL(12,2)"
    ),
    "store_orderlines": (
        "orderlineid BIGINT, orderid BIGINT, prod_id BIGINT, quantity INT, orderdate DATE, customerid BIGINT"
    ),
    "purchase_requests": (
        "request_seq BIGINT, requested_at TIMESTAMP_NTZ, customerid BIGINT, prods ARRAY<BIGINT>, "
        "quantities ARRAY<INT>"
    ),
}

# String columns of the graph's source files, in file order. Every record starts with `row_no`, its position in the
# file. Spark reads files in partitions, so this is the only reliable way to recover the original record order.
RECORD_COLUMNS = {
    "episode_rows": (
        "number_overall",
        "title",
        "viewers",
        "date_aired",
        "air_timestamp",
        "number_in_season",
        "season",
        "rating",
        "director",
        "writers",
    ),
    "character_rows": ("episode_id", "character_name", "actor"),
    "topic_rows": ("topic_id", "topic", "episode_id", "score"),
    "reference_rows": (
        "reference_text",
        "referenced_episode_id",
        "referencing_episode_id",
    ),
    "user_rows": (
        "user_id",
        "nationality",
        "social",
        "relationship",
        "kids",
        "age",
        "personality",
        "activity",
        "personagem_fav",
        "ep_fav",
        "topico_fav",
    ),
    "friendship_rows": ("id1", "id2"),
}

SCHEMAS = STORE_SCHEMAS | {
    name: ", ".join(["row_no BIGINT", *(f"{column} STRING" for column in columns)])
    for name, columns in RECORD_COLUMNS.items()
}
