"""marketspark: marketplace analytics and bulk changes as Spark DataFrame jobs.

Every operator answers for all users, sellers and products at once and takes
and returns DataFrames; nothing is collected to the driver.
"""

from marketspark.sources.tables import Marketplace

__all__ = ["Marketplace"]
