"""Registry of the jobs available from the command line."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from leafline.plans.clusters import (
    classifiers,
    clustering,
    embeddings,
    labelling,
    quality,
)
from leafline.plans.crops import modelling, preparation
from leafline.plans.frames import processing
from leafline.plans.images import files, networks, self_supervised
from leafline.plans.runs import logs, scores
from leafline.plans.sensors import control, feeds, fusion
from leafline.plans.services import streams
from leafline.plans.trays import selections, states

_JOBS = (
    feeds.sensor_ingest,
    feeds.validate_readings,
    feeds.limit_breach_summary,
    feeds.packet_loss_rate,
    feeds.feed_outages,
    feeds.feed_latency,
    fusion.sensor_gate_scores,
    fusion.asof_sensor_state,
    fusion.fuse_diagnoses,
    fusion.evaluate_sensor_fusion,
    control.pi_control_history,
    control.relay_commands,
    control.actuator_duty_cycles,
    control.crop_tracking_error,
    states.bootstrap_tray_states,
    states.merge_tray_states,
    states.export_state_documents,
    states.tray_dashboard_snapshot,
    selections.selection_changes,
    selections.encode_crop_selections,
    preparation.load_crop_csv,
    preparation.crop_column_roles,
    preparation.approx_column_cardinality,
    preparation.impute_crop_samples,
    preparation.category_code_tables,
    preparation.quantile_knots,
    preparation.approx_quantile_knots,
    preparation.prepare_crop_features,
    preparation.normalise_live_readings,
    preparation.invert_crop_scores,
    preparation.baseline_crop_setpoints,
    modelling.stratified_crop_split,
    modelling.train_crop_classifier,
    modelling.match_crop_to_readings,
    modelling.suggest_crop_conditions,
    modelling.crop_feature_importance,
    processing.frame_channel_gains,
    processing.grey_world_balance,
    processing.fixed_gain_balance,
    processing.excess_green_mask,
    processing.hsv_leaf_mask,
    processing.clean_leaf_masks,
    processing.segment_leaves,
    processing.image_colour_features,
    processing.model_input_tensors,
    files.unlabelled_manifest,
    files.labelled_manifest,
    files.training_batches,
    files.decode_images,
    files.decode_jpeg_images,
    files.augment_image_views,
    networks.pseudo_label_folder,
    networks.train_health_from_folders,
    networks.diagnose_images,
    networks.classify_folder,
    networks.pseudo_label_images,
    networks.train_health_classifier,
    networks.contrastive_pretraining,
    networks.extract_network_embeddings,
    networks.finetune_image_network,
    self_supervised.self_supervised_health_model,
    self_supervised.health_model_from_folder,
    embeddings.embedding_scaler_stats,
    embeddings.standardise_embeddings,
    embeddings.pca_explained_variance,
    embeddings.pca_reduce_embeddings,
    embeddings.batch_view_similarity,
    embeddings.contrastive_loss,
    clustering.pseudo_label_embeddings,
    clustering.pca_kmeans_pseudo_labels,
    clustering.cluster_count_sweep,
    clustering.nearest_centroid_assignment,
    clustering.refine_reviewed_clusters,
    quality.silhouette_exact,
    quality.silhouette_squared,
    quality.davies_bouldin_by_cluster,
    quality.calinski_harabasz_index,
    quality.cluster_quality_report,
    labelling.summarise_assignments_csv,
    labelling.cluster_distribution_report,
    labelling.cluster_review_sheet,
    labelling.export_cluster_folders,
    labelling.name_clusters,
    labelling.apply_cluster_names,
    labelling.build_labelled_dataset,
    labelling.export_dataset_folders,
    classifiers.train_fusion_classifier,
    classifiers.train_on_pseudo_labels,
    scores.class_probabilities,
    scores.confusion_matrix,
    scores.evaluate_test_set,
    scores.accuracy_gap,
    scores.multi_head_loss,
    scores.head_comparison,
    logs.training_curves,
    logs.best_checkpoints,
    logs.early_stopping,
    logs.run_leaderboard,
    streams.stream_sensor_ingest,
    streams.stream_state_upsert,
    streams.stream_stale_feed_fallback,
    streams.stream_packet_loss,
    streams.control_loop_service,
    streams.stream_selection_changes,
    streams.stream_setpoint_lookup,
    streams.crop_advice_service,
    streams.closed_loop_control,
    streams.stream_diagnosis_windows,
    streams.live_diagnosis_service,
    streams.publish_diagnosis_documents,
    streams.stream_minibatch_clusters,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
