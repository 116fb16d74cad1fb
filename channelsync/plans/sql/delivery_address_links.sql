WITH {order_line_products}, {verdicts},
confirmed AS (
  SELECT h.* FROM order_headers h JOIN verdicts v USING (message_id, client_order_ref) WHERE v.reason IS NULL
)
SELECT message_id, client_order_ref, address_id, address_id IS NULL AS is_new FROM (
SELECT c.message_id, c.client_order_ref,
       (SELECT MIN(p.partner_id) FROM partners p
        WHERE p.type = 'delivery' AND p.is_direct AND p.company_name = c.company AND p.street = c.street
          AND p.phone = c.phone AND lower(p.name) = lower(c.contact) AND contains(lower(p.zip), lower(c.postcode))) AS address_id
FROM confirmed c)
