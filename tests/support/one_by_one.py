"""Sequential pure-Python reference implementation of the store's purchase rules."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal


def round_to_cents(amount):
    if amount is None or abs(amount) >= Decimal("9999999999.995"):
        return None
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def top_k_by_score(scores, k):
    return sorted(scores, key=lambda key: (-scores[key], key))[:k]


def book_sequentially(tables, policy):
    """Yield (request_seq, status, tier, netamount, tax, totalamount) for a run on 2024-07-15.

    Discount eligibility is recomputed for each request.
    """
    ages = dict(tables["store_customers"])
    categories = {row[0]: row[1] for row in tables["store_products"]}
    prices = {row[0]: row[4] for row in tables["store_products"]}
    stock = {product: units for product, units, _ in tables["store_inventory"]}
    category_sales = Counter()
    june_sales = Counter()
    customer_spend = Counter()
    purchase_history = {}
    for product, _, sales in tables["store_inventory"]:
        if product in categories:
            category_sales[categories[product]] += sales
    for _, _, product, quantity, day, customer in tables["store_orderlines"]:
        purchase_history.setdefault(customer, set()).add(product)
        if (day.year, day.month) == (2024, 6):
            june_sales[product] += quantity
    for _, _, customer, _, _, total in tables["store_orders"]:
        customer_spend[customer] += total
    best_sellers = set(top_k_by_score(june_sales, policy.top_products))

    def get_rejection_reason(customer, product_ids, quantities):
        if customer not in ages:
            return "unknown_customer"
        if (
            not product_ids
            or len(product_ids) != len(quantities or [])
            or any((units or 0) < 1 for units in quantities)
        ):
            return "malformed"
        if any(product not in prices for product in product_ids):
            return "unknown_product"
        requested_units = {
            product: sum(q for p, q in zip(product_ids, quantities) if p == product)
            for product in product_ids
        }
        return (
            "out_of_stock"
            if any(
                units > stock.get(product, units)
                for product, units in requested_units.items()
            )
            else None
        )

    for seq, _, customer, product_ids, quantities in sorted(
        {row[0]: row for row in tables["purchase_requests"]}.values()
    ):
        if status := get_rejection_reason(customer, product_ids, quantities):
            yield seq, status, None, None, None, None
            continue
        senior_spend = {
            customer_id: total
            for customer_id, total in customer_spend.items()
            if (ages.get(customer_id) or 0) > policy.older_than
        }
        if customer not in purchase_history:
            cheap_product_stock = {
                p: units
                for p, units in stock.items()
                if p in prices and prices[p] < policy.cheap_below
            }
            tier = "first"
            factor = policy.first_purchase_factor
            discounted = top_k_by_score(
                cheap_product_stock, policy.discount_list_length
            )
        elif purchase_history[customer] & best_sellers and customer in top_k_by_score(
            senior_spend, policy.top_spenders
        ):
            least_sold_category = min(
                category_sales,
                key=lambda category: (category_sales[category], category),
                default=None,
            )
            tier = "best"
            factor = policy.best_customer_factor
            discounted = [
                p for p in product_ids if categories[p] == least_sold_category
            ]
        else:
            tier, factor, discounted = "regular", 1, []
        net = Decimal(0)
        for product, units in zip(product_ids, quantities):
            if net is not None:
                net = round_to_cents(
                    (net + prices[product] * (factor if product in discounted else 1))
                    * units
                )
            if product in stock:
                stock[product] -= units
                category_sales[categories[product]] += units
        tax = None if net is None else round_to_cents(net * Decimal("0.1212"))
        total = None if net is None else round_to_cents(net + tax)
        purchase_history.setdefault(customer, set()).update(product_ids)
        customer_spend[customer] += total or 0
        yield (
            seq,
            "accepted",
            tier,
            *((None,) * 3 if total is None else (net, tax, total)),
        )
