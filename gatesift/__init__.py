"""Web-security log analytics on Spark: curate request, firewall and decoy-alert logs and report on them."""

__version__ = "0.1.0"
