"""fleetlens: shared-vehicle fleet feed analytics on Spark.

Ingest of deployment, pickup and ride feeds with latest-version dedup and
audits, each vehicle's last deployment-to-pickup cycle and the rides inside it,
and lookup reports by vehicle id or QR code for whole tables of keys.
"""

__version__ = "0.1.0"
