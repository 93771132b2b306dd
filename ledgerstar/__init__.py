"""ledgerstar: a Spark-native retail sales warehouse.

Raw customer, product and order extracts are loaded through three layers:

* bronze - the delivery as received, one full replace per load;
* silver - cleansed, typed and repaired rows, loaded incrementally behind
  data-quality checks (only new or changed rows are staged);
* gold - a star schema (``dim_customers``, ``dim_products``, ``fact_orders``)
  with stable surrogate keys, audited against its constraints before every write.

On the star schema the library provides KPIs, breakdowns by geography, product
and time, and top-N rankings. Everything is expressed with DataFrame operations
so Catalyst and adaptive query execution plan the work.
"""

__all__ = ["__version__"]

__version__ = "0.3.0"
