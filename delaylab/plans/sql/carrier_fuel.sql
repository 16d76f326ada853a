SELECT unique_carrier, sum(total_gallons) AS total_gallons FROM fuel_consumption
WHERE unique_carrier IN (SELECT op_unique_carrier FROM curated) GROUP BY 1
