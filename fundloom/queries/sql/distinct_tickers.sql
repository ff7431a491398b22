SELECT ticker FROM prices GROUP BY ticker
