"""Reference SQL (DuckDB dialect) for price lists and pseudonymous orders."""

from __future__ import annotations

PROMOTION_PRICE_LIST = """
SELECT c.product_id, c.country_id, n.product_name, c.rrp, p.promotion_id, p.discount,
       CASE WHEN p.promotion_id IS NULL THEN c.rrp ELSE c.rrp * (1 - p.discount) END AS offer_price
FROM (SELECT product_id, country_id, MAX(rrp) AS rrp FROM product_cost GROUP BY ALL) c
LEFT JOIN product n USING (product_id)
LEFT JOIN promotion p ON p.product_id = c.product_id AND p.promotion_year = 2016
"""
