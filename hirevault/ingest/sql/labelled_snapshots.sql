SELECT *,
${title_labels}
FROM stage_history
