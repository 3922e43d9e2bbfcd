"""emporia: a Spark-native marketplace warehouse.

Raw daily extracts of a multi-seller shop go through bronze, silver and gold
layers, merge into a star-schema warehouse with stable surrogate keys, are
gated by data-quality rules and feed revenue, region, seller, product and RFM
analytics. Every step is a DataFrame transformation that Spark plans and
distributes; see README.md for the layout.
"""

__version__ = "0.1.0"
