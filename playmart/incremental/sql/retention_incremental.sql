SELECT * FROM ${after_deliveries(retention)}
