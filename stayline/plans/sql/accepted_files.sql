-- The files of the deliveries that pass validation.
-- uses: delivery_checks
SELECT filepath
FROM csv_files
WHERE deliveryid NOT IN (SELECT deliveryid FROM delivery_checks WHERE status <> 'ok')
