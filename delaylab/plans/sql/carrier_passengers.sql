SELECT unique_carrier, sum(passengers) AS passengers FROM passengers
WHERE unique_carrier IN (SELECT op_unique_carrier FROM curated) GROUP BY 1
