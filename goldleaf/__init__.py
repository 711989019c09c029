"""goldleaf: a sales warehouse on Spark, from raw CRM and ERP feeds to a star schema.

Layers: raw feeds (bronze) are cleaned into silver tables and published as a
gold star schema (customer and product dimensions, a sales fact), with
data-quality checks, reports, incremental and streaming ingestion.
"""
