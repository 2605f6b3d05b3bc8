"""shipflow: turns dirty shipment landings into clean, report-ready tables on Spark.

Layers: raw landings -> bronze (one current row per key) -> silver (cleansed, typed)
-> gold (one wide reporting table), plus reports, audits, history and streaming jobs.
Everything is expressed as DataFrame plans so Catalyst and AQE choose the physical strategy.
"""

__all__ = ["schemas"]
