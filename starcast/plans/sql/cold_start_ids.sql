SELECT * FROM @id_universe ANTI JOIN @profile_ids USING (side, entity_id)
