SELECT * FROM audited_trips WHERE few_satellites OR too_far OR many_vehicles
