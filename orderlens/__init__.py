"""orderlens: retail order analytics on Spark.

From raw customer, product, order and order-line extracts the library builds a
small warehouse (order fact, customer and product dimensions with exact RFM
segments and product profitability) and answers KPI, trend, breakdown, data
quality, cohort and top-k questions. Status change feeds are processed with
Structured Streaming, and reproducible shop tables of any size can be generated.

Everything is expressed with DataFrame operations so Catalyst can prune,
push down and plan the work; nothing passes whole through the driver.
"""
