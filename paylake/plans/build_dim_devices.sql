SELECT
    sha256(
        CASE WHEN device_os IS NULL THEN 'N' ELSE 'V' || CAST(length(device_os) AS VARCHAR) || ':' || device_os END
        || '|' ||
        CASE WHEN device_ip_address IS NULL THEN 'N'
             ELSE 'V' || CAST(length(device_ip_address) AS VARCHAR) || ':' || device_ip_address END
    ) AS device_key,
    device_os,
    device_ip_address,
    count(*) AS transactions,
    count(DISTINCT customer_id) AS customers
FROM silver
GROUP BY device_os, device_ip_address
