-- Requests per normalised requester name.
SELECT lower(trim(requested_by)) AS requester, count(*) AS requests,
       count(DISTINCT process_id) AS processes, min(requested_date) AS first_requested,
       max(requested_date) AS last_requested
FROM requests GROUP BY 1
