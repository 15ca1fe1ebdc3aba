-- Host classification per raw host.
WITH h AS (SELECT device.web_info.hostname AS hostname, count(*)::BIGINT AS events FROM web_events GROUP BY ALL),
c AS (
  SELECT hostname, events,
         CASE WHEN starts_with(hostname, 'checkout.') THEN substr(hostname, 10)
              WHEN starts_with(hostname, 'shop.') THEN substr(hostname, 6)
              WHEN starts_with(hostname, 'www.') THEN substr(hostname, 5) ELSE hostname END AS extracted_hostname,
         CASE WHEN hostname LIKE '%lumenbay%' AND hostname NOT LIKE '%deploy%' AND hostname NOT LIKE '%sandbox%'
                   AND hostname NOT LIKE '%production%' AND hostname NOT LIKE '%staging%'
                   AND hostname NOT LIKE '%development%' AND hostname NOT LIKE '%test%'
                   AND hostname NOT LIKE '%local%' AND hostname NOT LIKE '%translate%'
                   AND hostname NOT LIKE '%capture%' AND hostname NOT LIKE '%mall%'
                   AND hostname NOT LIKE '%edgemesh%' THEN '1' ELSE '0' END AS production_domain_flag
  FROM h
)
SELECT hostname, extracted_hostname, production_domain_flag,
       CASE WHEN production_domain_flag = '0' OR extracted_hostname = 'lumenbay.example' THEN 'US' ELSE 'Intl' END
         AS region_extracted, events
FROM c
