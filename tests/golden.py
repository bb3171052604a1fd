"""A small raw layer with every defect the cleaning rules handle.

The rows are made up for the tests: repeated rows, a leading-zero zip, one
person under two ids, NULL required fields, an offset timestamp that crosses a
month in UTC, an unparseable timestamp, an invalid and a valid row for one
key, unknown products, non-numeric amounts and a split payment.
"""

from __future__ import annotations

import os

BATCH = "2026-03-31"

RAW_CSV = {
    "customers": """"customer_id","customer_unique_id","customer_zip_code_prefix","customer_city","customer_state"
"c1","u1","01409",alpha,SP
c1,u1,01409,alpha,SP
c2,u1,9790,beta,SP
c3,u3,,,RJ
c4,u4,22775,gamma,RJ
c5,,30110,delta,MG
,u6,40010,epsilon,BA""",
    "orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-10 10:00:00,2018-01-10 11:00:00,,,
o1,c1,delivered,2018-01-10 10:00:00,2018-01-10 11:00:00,,,
o2,c1,canceled,2018-01-31 23:30:00-03:00,,,,
o3,c2,delivered,not-a-date,,,,
o4,c3,shipped,2018-02-05 08:00:00,,,,
o5,c5,delivered,2018-01-20 12:00:00,,,,
o6,,created,2018-03-01 00:00:00,,,,
""",
    "order_items": """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,2018-01-15 00:00:00,100.00,10.00
o1,2,p2,s1,,50.00,0
o2,1,p1,s1,,-5.00,1.00
o2,1,p1,s1,,40.00,5.00
o3,1,p9,s2,,20.00,2.00
o4,1,p2,s2,,30.00,3.00
o4,2,p2,s2,,abc,3.00
o5,1,,s2,,10.00,1.00
o5,2,p1,s2,,70.00,
""",
    "products": """product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,toys,40,280,1,225,16,10,14
p1,toys,40,280,1,225,16,10,14
p2,,,,,500,20,20,20
,books,10,100,1,300,20,3,14
""",
    "payments": """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,3,120.00
o1,2,voucher,1,40.00
o1,2,voucher,1,40.00
o2,1,boleto,1,45.00
o3,1,credit_card,1,22.00
o4,1,voucher,1,-1.00
o5,1,credit_card,2,80.00
,1,boleto,1,9.00
""",
}


def write_raw_layer(root: str, batch: str = BATCH) -> str:
    """Write the raw CSV batches under ``root/<table>/ingestion_date=<batch>/``."""
    for table, text in RAW_CSV.items():
        folder = os.path.join(root, table, f"ingestion_date={batch}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "batch-00001.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return root
