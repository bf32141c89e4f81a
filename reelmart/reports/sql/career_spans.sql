SELECT actor_id, career_span_years FROM ${dim_actors}
