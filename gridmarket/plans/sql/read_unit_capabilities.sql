-- The raw plant registry.
SELECT resource_id, energy_source,
       if(isnan(net_dependable_capacity), NULL, net_dependable_capacity) AS net_dependable_capacity,
       cod, valid_from, valid_to, baa_id
FROM unit_capabilities
