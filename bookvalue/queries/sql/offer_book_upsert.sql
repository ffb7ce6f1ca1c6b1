SELECT customer_id, later.products_updated, earlier.next_best_offer AS previous_offer,
    later.next_best_offer, later.opportunity_value,
    earlier.opportunity_rank AS previous_rank, later.opportunity_rank
FROM {_offers} earlier JOIN {_refreshed_offers} later USING (customer_id)
