-- layered
, counts AS (
  SELECT d.state_name, b.nic_code, count(*) AS value
  FROM bridge b JOIN dim_enterprise d ON b.enterprise_key = d.enterprise_key
  WHERE d.state_name IS NOT NULL GROUP BY 1, 2
)
SELECT state_name, CAST(rank AS INTEGER) AS rank, nic_code, value FROM (
  SELECT *, row_number() OVER (PARTITION BY state_name ORDER BY value DESC, nic_code) AS rank FROM counts)
WHERE rank <= 5
