SELECT level AS severity, ns, service AS service_name, count(*) AS c FROM {{alerts}} GROUP BY level, ns, service
